{panel}
SELECT * FROM panel
