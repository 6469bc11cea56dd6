-- uses: numbered
SELECT *, (4 - (n_dev - 1 - pos) // (n_dev // 6))::INT AS block_no, n_dev - (5 - block_no) * (n_dev // 6) - 6 AS train_end
FROM numbered WHERE n_dev >= 6 AND n_dev - 5 * (n_dev // 6) > 6 AND pos >= n_dev - 5 * (n_dev // 6) AND pos < n_dev
