-- uses: stats_detailed
WITH rules (issue_type, kind, weight) AS (
    VALUES ('Ad-hoc', 'Ad-hoc и выгрузки', 0.91),
           ('Ad-hoc', 'Бизнесовая операционка', 0.09),
           ('Задача', 'Бизнесовые проекты развития', 0.33),
           ('Задача', 'Технические проекты развития', 0.77),
           ('Доработка отчета', 'Бизнесовые проекты развития', 1),
           ('Новый отчет', 'Бизнесовые проекты развития', 1),
           ('Ошибка', 'Техническая операционка', 1),
           ('Fail', 'Техническая операционка', 1)
),
booked AS (
    SELECT team, year_created, month_created, coalesce(kind, '') AS load_type,
           coalesce(sum(in_progress_days * coalesce(weight, 1)), 0) AS in_progress_days
    FROM stats_detailed
    LEFT JOIN rules USING (issue_type)
    WHERE team IS NOT NULL AND issue_created IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(in_progress_days) OVER (PARTITION BY team, year_created, month_created)
           AS in_progress_days_month,
       in_progress_days / nullif(in_progress_days_month, 0) AS share
FROM booked
