-- uses: funnel_first_touch
-- Per user: which steps came after their predecessor, and how many did so from the start.
SELECT *, [
        coalesce(times[k] > if(k = 1, '-infinity'::TIMESTAMP, times[k - 1]), false)::INT
        FOR k IN range(1, 7)
    ] AS in_order,
    list_position(list_append(in_order, 0), 0) - 1 AS depth
FROM (SELECT *, list_value(*COLUMNS('^ts_')) AS times FROM funnel_first_touch)
