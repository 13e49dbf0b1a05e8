-- Pairs of dishes ordered at one sitting, with share and lift.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), x AS (
  SELECT DISTINCT cover_id, trim(name, (SELECT s FROM ws)) AS dish FROM bill_items JOIN menu USING (menu_id) WHERE trim(name, (SELECT s FROM ws)) <> ''),
k AS (SELECT dish, count(*) AS n FROM x GROUP BY 1), total AS (SELECT count(DISTINCT cover_id) AS n FROM x)
SELECT a.dish AS dish_a, b.dish AS dish_b, count(*) AS together, count(*) / (SELECT n FROM total) AS share,
       count(*) * (SELECT n FROM total) / (any_value(ka.n) * any_value(kb.n)) AS lift
FROM x a JOIN x b ON a.cover_id = b.cover_id AND a.dish < b.dish JOIN k ka ON ka.dish = a.dish JOIN k kb ON kb.dish = b.dish
GROUP BY 1, 2
