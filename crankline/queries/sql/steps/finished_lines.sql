SELECT * FROM located_lines WHERE starts_so_far > 0 AND end_offset IS NOT NULL AND NOT is_end
