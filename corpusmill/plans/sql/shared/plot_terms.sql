SELECT line_no, unnest(regexp_extract_all(lower(plot), '[\pL\pN_]{2,}')) AS word FROM plots
