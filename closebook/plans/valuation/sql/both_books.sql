-- uses: nav_assets, nav_loans
SELECT *, 'asset' AS book FROM nav_assets
UNION ALL
SELECT *, 'loan' FROM nav_loans
