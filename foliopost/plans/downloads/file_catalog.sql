SELECT path, account, mtime, replace(path, '\', '/') AS clean_path, string_split(clean_path, '/')[-1] AS file_name,
    format, report
FROM exports
