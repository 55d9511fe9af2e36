-- uses: metrics_clean
SELECT * FROM metrics_clean
