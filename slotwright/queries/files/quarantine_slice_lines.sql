SELECT file_name, line_no, layout, outcome AS reason, line_text
FROM named_slice_lines
WHERE outcome NOT IN ('good', 'skipped')
