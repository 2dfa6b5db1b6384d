-- The rows that the purchase rules apply to. A definition may put another relation in its place.
SELECT * FROM purchases
