SELECT path, kind, -1 AS position, '' AS expected, '' AS found
FROM checked_sheets WHERE kind <> 'contacts' AND fault = 'no_rows'
UNION ALL
SELECT path, kind, position, expected, found
FROM checked_sheets JOIN header_mismatches USING (path, kind) WHERE fault = 'wrong_headers'
