SELECT * FROM work_calendar
