-- A pattern for the white space at both ends of a text.
'^[' || ${white_space} || ']+|[' || ${white_space} || ']+$'
