-- The one or two tokens that the enclosing statement's "run" of word characters consists of.
CASE
    WHEN regexp_matches(run, '.(n''t|''s|''m|''d|''re|''ve|''ll)$')
    THEN string_split(regexp_replace(run, '(n''t|''s|''m|''d|''re|''ve|''ll)$', ' \1'), ' ')
    ELSE [run]
END
