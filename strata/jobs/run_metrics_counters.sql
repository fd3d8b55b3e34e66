SELECT * FROM (VALUES
    ('rows', (SELECT count(*) FROM order_feed)),
    ('status_completed', (SELECT count(*) FROM order_feed WHERE order_status = 'completed')),
    ('status_pending', (SELECT count(*) FROM order_feed WHERE order_status = 'pending')),
    ('status_cancelled', (SELECT count(*) FROM order_feed WHERE order_status = 'cancelled')),
    ('status_returned', (SELECT count(*) FROM order_feed WHERE order_status = 'returned')),
    ('status_other', (SELECT count(*) FROM order_feed
        WHERE order_status IS NOT NULL AND order_status NOT IN ('completed', 'pending', 'cancelled', 'returned'))),
    ('status_null', (SELECT count(*) FROM order_feed WHERE order_status IS NULL)),
    ('customer_null', (SELECT count(*) FROM order_feed WHERE customer_id IS NULL)),
    ('amount_null', (SELECT count(*) FROM order_feed WHERE total_amount IS NULL)),
    ('amount_negative', (SELECT count(*) FROM order_feed WHERE total_amount < 0))
) t(counter, value)
