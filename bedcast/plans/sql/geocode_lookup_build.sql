{log}, {report}
SELECT * FROM geo
