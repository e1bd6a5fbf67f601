SELECT * FROM typed_slice_lines WHERE layout <> 'header'
