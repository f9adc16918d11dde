WITH fields AS (
    SELECT product_id, generate_subscripts(custom_fields, 1)::INT AS field_pos, unnest(custom_fields) AS field
    FROM products
)
SELECT product_id, field_pos, field.field_scope, field.field_name, field.field_type,
       coalesce(field.required IN ('on', '1'), false) AS required,
       coalesce(field.show_order IN ('on', '1'), false) AS show_order, false AS added
FROM fields
UNION ALL
SELECT product_id, coalesce(len(custom_fields), 0)::INT + 1, 'product', 'Organization Name', 'text', true, true, true
FROM products
WHERE server_type = 'cloud' AND org_type = '2' AND product_id NOT IN (
    SELECT product_id FROM fields WHERE field.field_scope = 'product' AND field.field_name = 'Organization Name')
