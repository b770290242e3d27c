SELECT id, ts, text, replace(text, '#', '') AS cleaned FROM ${english_originals}
