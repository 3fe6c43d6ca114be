SELECT building, timestamp, temperature
FROM bronze WHERE building IN ('Paviliun Ébano', 'Gedung Flamboyan')
