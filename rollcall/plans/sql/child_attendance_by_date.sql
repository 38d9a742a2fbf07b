SELECT * FROM cbd
