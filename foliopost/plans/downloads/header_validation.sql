SELECT path, account, report, n_rows,
    coalesce(array_to_string(list_sort([h FOR h IN required IF NOT list_contains(headers, h)]), '|'), '')
        AS missing_headers,
    coalesce(array_to_string([h FOR h IN headers IF NOT list_contains(required || optional, h)], '|'), '')
        AS unknown_headers,
    is_sound,
    coalesce(headers <> lag(headers) OVER (PARTITION BY account, report ORDER BY mtime, path), false) AS layout_changed
FROM (SELECT *, list_sort(list_distinct([h FOR h IN header IF trim(h, ' ') <> ''])) AS headers FROM sheets)
WHERE format = 'xls'
