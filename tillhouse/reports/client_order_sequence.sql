-- uses: known_orders, timed_sessions
WITH started AS (
    SELECT client_id, session_id, min(session_at_ts) AS start FROM timed_sessions GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER history AS order_number, lag(order_id) OVER history AS previous_order_id,
           lag(order_at_ts) OVER history AS previous_at, sum(net_item_revenue) OVER history AS running_net_revenue
    FROM known_orders
    WINDOW history AS (PARTITION BY client_id ORDER BY order_at_ts, order_id)
)
SELECT order_id, client_id, order_number, previous_order_id,
       order_at_ts::DATE - previous_at::DATE AS days_since_previous,
       running_net_revenue,
       (SELECT count(started.session_id) FROM started
        WHERE client_id = numbered.client_id AND start <= order_at_ts
          AND (start > previous_at OR previous_at IS NULL)) AS sessions_before
FROM numbered
