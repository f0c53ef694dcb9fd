-- Classification entries resolved to the goods categories they point at.
WITH d AS (SELECT source_schema, source_code, source_label, trade_code FROM crosswalk_codes WHERE source_schema <> 'trade_goods'),
f AS (SELECT source_code AS category, source_label AS category_label, spine_domain AS category_domain
      FROM crosswalk_codes WHERE source_schema = 'trade_goods')
SELECT d.*, f.category, f.category_label, f.category_domain, f.category IS NOT NULL AS linked
FROM d LEFT JOIN f ON d.trade_code = f.category
