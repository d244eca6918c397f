SELECT * FROM (VALUES $tag_rows) AS listed(wire_place, channel, tag_name)
