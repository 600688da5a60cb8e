SELECT array_to_string([chr(code) FOR code IN [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160]], '') AS blanks
