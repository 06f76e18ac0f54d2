-- uses: sprint_members
SELECT sprint, dt,
       sum(points)::BIGINT AS total_points,
       count(*) FILTER (done_on IS NULL OR done_on > dt) AS remaining_issues,
       sum(if(done_on IS NULL OR done_on > dt, points, 0))::BIGINT AS remaining_points,
       sum(points) * (SELECT count(*) FILTER (other.dt > days.dt) / nullif(count(*), 0)
                      FROM work_calendar other
                      WHERE other.day_type = 'working' AND other.dt BETWEEN start_dt AND end_dt)
           AS ideal_points
FROM sprint_members
JOIN work_calendar days ON dt BETWEEN start_dt AND end_dt
GROUP BY sprint, dt, start_dt, end_dt
