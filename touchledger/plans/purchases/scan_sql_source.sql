SELECT * FROM purchases
