-- uses: numbered
SELECT *, ((pos - n_dev) // 63)::INT AS block_no, n_dev + (pos - n_dev) // 63 * 63 - 6 AS train_end
FROM numbered WHERE pos >= n_dev AND n_dev > 6
