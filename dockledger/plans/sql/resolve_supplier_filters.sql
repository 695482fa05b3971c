SELECT DISTINCT filter_id, coalesce(supplier_id::VARCHAR, 'All') AS supplier_id
FROM dashboard_filters
LEFT JOIN $supplier_directory
  ON list_contains(supplier_labels, label) AND NOT list_contains(supplier_labels, 'All')
