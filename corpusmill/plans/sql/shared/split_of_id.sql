-- The split of the enclosing statement's "id".
CASE ('0x' || left(md5('324:' || id), 8))::BIGINT % 10 WHEN 8 THEN 'validation' WHEN 9 THEN 'test' ELSE 'train' END
