SELECT h.position, h.name AS export_name,
       coalesce((SELECT arg_min(r.name, r.position) FROM export_layout AS r
                 WHERE r.sheet = 'rename' AND r.new_name = h.name), h.name) AS source_name
FROM export_layout AS h WHERE h.sheet = 'header'
