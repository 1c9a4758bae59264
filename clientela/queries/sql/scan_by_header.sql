SELECT row_id, field, path,
    cell.text AS cell_text, cell.num AS cell_num, cell.ts AS cell_ts, cell.flag AS cell_flag
FROM field_cells
WHERE kind = 'contacts'
