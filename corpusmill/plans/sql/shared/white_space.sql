-- The body of a character class for the Unicode White_Space property.
'\t-\r\x{85}\p{Z}'
