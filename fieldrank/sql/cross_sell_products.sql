WITH listed AS (SELECT crop, unnest(products) AS product, generate_subscripts(products, 1) AS place FROM crop_catalog),
offers AS (
    SELECT crop, product, place, lower(trim(product, ' ')) AS key FROM listed l
    WHERE product IS NOT NULL AND NOT EXISTS (
        FROM listed e WHERE e.crop = l.crop AND e.place < l.place AND lower(trim(e.product, ' ')) = lower(trim(l.product, ' ')))),
carried AS (SELECT retailer_id, lower(trim(product, ' ')) AS key FROM sell_out GROUP BY ALL HAVING sum(units_sold) > 0),
pairs AS (
    SELECT r.retailer_id, o.product, o.place, count(DISTINCT p.retailer_id) AS peers, count(DISTINCT c.retailer_id) AS peers_carrying
    FROM retailers r JOIN offers o ON o.crop = r.primary_crop
    JOIN retailers p ON p.district = r.district AND p.primary_crop = r.primary_crop AND p.retailer_id <> r.retailer_id
    LEFT JOIN carried c ON c.retailer_id = p.retailer_id AND c.key = o.key
    WHERE NOT EXISTS (FROM carried own WHERE own.retailer_id = r.retailer_id AND own.key = o.key)
    GROUP BY ALL),
ranked AS (
    SELECT retailer_id, row_number() OVER (PARTITION BY retailer_id ORDER BY peers_carrying DESC, place)::int AS rank, product, peers, peers_carrying
    FROM pairs WHERE peers_carrying > 0)
SELECT * FROM ranked WHERE rank <= 3
