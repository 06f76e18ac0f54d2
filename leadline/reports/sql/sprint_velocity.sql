-- uses: sprint_members
WITH totals AS (
    SELECT sprint, split_part(sprint, '.', 1) AS board, start_dt,
           count(*) AS issues,
           sum(own.points)::BIGINT AS points,
           count(*) FILTER (done_on BETWEEN start_dt AND end_dt) AS completed_issues,
           sum(if(done_on BETWEEN start_dt AND end_dt, own.points, 0))::BIGINT AS completed_points,
           count(*) FILTER (EXISTS (SELECT 1 FROM sprint_members other
                                    WHERE other.id = own.id AND other.start_dt < own.start_dt))
               AS carried_in
    FROM sprint_members own
    GROUP BY sprint, start_dt
)
SELECT * EXCLUDE (start_dt),
       avg(completed_points) OVER (PARTITION BY board ORDER BY start_dt, sprint ROWS 2 PRECEDING)
           AS velocity
FROM totals
