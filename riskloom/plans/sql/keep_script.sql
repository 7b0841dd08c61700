-- Store names reduced to the ideographs U+4E00 to U+9FA5.
SELECT store_id, regexp_replace(any_value(name), '[^\x{4e00}-\x{9fa5}]', '', 'g') AS cleaned
FROM stores GROUP BY store_id
