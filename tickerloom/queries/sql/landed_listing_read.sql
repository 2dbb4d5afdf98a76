SELECT DISTINCT * FROM listing
