SELECT * FROM vbd
