SELECT path, account, replace(path, '\', '/') AS clean_path, report FROM labelled_files
