SELECT kind, layout, count(*) AS workbooks, count(*) FILTER (fault = 'none') AS sound_workbooks,
    sum(data_rows)::BIGINT AS data_rows, min(path) AS first_path
FROM checked_sheets
JOIN (
    SELECT path, kind,
        coalesce(string_agg(heading, '|' ORDER BY position) FILTER (position <= last_used), '')
            AS layout
    FROM (
        SELECT *, max(position) FILTER (heading <> '') OVER (PARTITION BY path, kind) AS last_used
        FROM header_cells
    )
    GROUP BY path, kind
) USING (path, kind)
GROUP BY kind, layout
