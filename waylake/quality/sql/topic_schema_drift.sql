WITH fields AS (
    SELECT topic, broker_time, field.key AS field_name,
        CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(field.type) END AS json_type
    FROM messages, json_each(doc) field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY message_id, field.key)
)
SELECT topic, field_name, json_type, count(*) AS messages, min(broker_time) AS first_seen,
    max(broker_time) AS last_seen, coalesce(list_contains(names, field_name), false) AS declared
FROM fields LEFT JOIN declared_fields USING (topic) GROUP BY ALL
