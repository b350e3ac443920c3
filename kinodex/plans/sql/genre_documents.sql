-- One document per genre row, copied as stored.
SELECT id, name, description FROM genre
