-- The normalized form of the enclosing statement's "raw" text.
(coalesce(raw, ''))
    .regexp_replace('http[^' || ${white_space} || ']+', '', 'g')
    .lower()
    .regexp_replace('[' || ${white_space} || ']+', ' ', 'g')
    .trim(' ')
    .regexp_replace('<[^>]*>', '', 'g')
