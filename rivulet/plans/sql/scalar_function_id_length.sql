-- Characters in every sensor id.
SELECT seq, id, CAST(length(id) AS INTEGER) AS id_length FROM water_readings
