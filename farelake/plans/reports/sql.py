"""Independent DuckDB SQL reference query for the product report, used to verify results in tests."""

AVERAGE_PRICE_BY_BRAND = """
    WITH pages AS (SELECT try_cast(json_text AS JSON) -> '$.products' AS products FROM product_pages),
    items AS (SELECT unnest(products -> '$[*]') AS item FROM pages WHERE json_type(products) = 'ARRAY'),
    priced AS (
        SELECT if(json_exists(item, '$.brand'), item ->> '$.brand', 'N/A') AS brand,
               CASE WHEN json_type(item, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN ((item ->> '$.price')::DECIMAL(28, 8) * 100000000)::HUGEINT END AS price
        FROM items WHERE json_type(item) = 'OBJECT')
    SELECT brand,
           ((sign(sum(price)) * ((abs(sum(price)) // count(price) + 500000) // 1000000))::BIGINT * 0.01)
               ::DECIMAL(18, 2) AS avg_price
    FROM priced GROUP BY brand ORDER BY avg_price DESC NULLS LAST
"""
