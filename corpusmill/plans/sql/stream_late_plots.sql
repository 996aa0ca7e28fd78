SELECT * FROM ${movie_annotation_job}
