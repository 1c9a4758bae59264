SELECT path, kind, coalesce(matched, 'none') AS matched, sheet, sheet_index
FROM (SELECT DISTINCT path, kind FROM sheet_rows JOIN sheet_names USING (kind))
LEFT JOIN chosen_sheets USING (path, kind)
