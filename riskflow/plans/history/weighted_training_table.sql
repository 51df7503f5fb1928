SELECT
    row_id, trans_date_trans_time, category, amt, gender, state, lat, long, city_pop, dob, is_fraud,
    if(is_fraud = 1, count(*) FILTER (is_fraud = 0) OVER () / count(*) FILTER (is_fraud = 1) OVER (), 1)
        AS class_weight
FROM card_transactions
