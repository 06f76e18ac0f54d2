SELECT *
FROM (VALUES ('Ad-hoc', 'Ad-hoc и выгрузки', 0.91),
             ('Ad-hoc', 'Бизнесовая операционка', 0.09),
             ('Задача', 'Проекты развития', 1),
             ('Доработка отчета', 'Проекты развития', 1),
             ('Новый отчет', 'Проекты развития', 1),
             ('Ошибка', 'Техническая операционка', 1),
             ('Fail', 'Техническая операционка', 1)) AS rules (issue_type, load_type, weight)
