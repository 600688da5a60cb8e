SELECT file_no, line_no, reason, header_line_no, line_text FROM classified_lines WHERE reason IS NOT NULL
