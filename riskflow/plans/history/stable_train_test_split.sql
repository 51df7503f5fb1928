SELECT
    row_id, trans_num,
    (('0x' || md5(coalesce(trans_num, row_id::VARCHAR))[:8])::BIGINT % 100)::INTEGER AS bucket_no,
    if(bucket_no < 80, 'train', 'test') AS split
FROM card_transactions
