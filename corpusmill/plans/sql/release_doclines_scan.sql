SELECT file_name, line, text FROM ${release_lines}
