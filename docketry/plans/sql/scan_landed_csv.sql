SELECT * FROM {{csv_records}} SEMI JOIN region_manifest USING (source_folder)
