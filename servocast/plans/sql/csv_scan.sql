SELECT line.file_id, line.line_no, line.asset_id, line.verdict, good.* EXCLUDE (file_id, line_no, asset_id, verdict)
FROM export_frames AS line
LEFT JOIN export_frames AS good ON good.file_id = line.file_id AND good.line_no = line.line_no AND good.verdict = 'good'
