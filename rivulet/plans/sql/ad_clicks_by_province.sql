-- Ad clicks per province and ad.
SELECT province, ad_id, count(*) AS count FROM ad_clicks GROUP BY province, ad_id
