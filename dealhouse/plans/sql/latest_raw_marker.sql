SELECT max(extracted_at) AS latest_raw_marker FROM delivered_rows
