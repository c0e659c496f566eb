-- uses: latest_versions
SELECT *, 'unknown_store' AS rejection_reason
FROM latest_versions ANTI JOIN stores USING (store_id)
WHERE quantity > 0 AND product_id IS NOT NULL AND store_id IS NOT NULL
