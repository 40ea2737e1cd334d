-- The fixed merchant category lookup.
SELECT merchant_key::BIGINT AS merchant_key, merchant_category, category_group, category_type, is_high_risk,
       category_description, typical_transaction_range
FROM (VALUES (1, 'Grocery', 'Retail', 'Essential', false, 'What a household eats and uses up', 'small, weekly'),
       (2, 'Gas', 'Automotive', 'Essential', false, 'Filling up a car', 'small, weekly'),
       (3, 'Restaurant', 'Food Service', 'Discretionary', false, 'Meals that someone else cooked', 'small, several a week'),
       (4, 'Retail', 'Shopping', 'Discretionary', false, 'Goods bought in a shop', 'small to medium, monthly'),
       (5, 'Healthcare', 'Medical', 'Essential', false, 'Care, treatment and medicine', 'medium, rare'),
       (6, 'Entertainment', 'Leisure', 'Discretionary', false, 'Tickets, games and subscriptions', 'small, monthly'),
       (7, 'ATM', 'Banking', 'Service', false, 'Notes taken from or put into a machine', 'medium, round amounts'),
       (8, 'Online', 'E-commerce', 'Mixed', false, 'Goods ordered on the web', 'small to medium, weekly'),
       (9, 'Transfer', 'Banking', 'Service', false, 'Money moved between accounts', 'medium to very large'),
       (10, 'Payment', 'Financial', 'Service', false, 'What is owed for bills and loans', 'medium to large, monthly'),
       (11, 'Cash Advance', 'Financial', 'Credit', true, 'Cash borrowed on a card', 'medium, a sign of strain'),
       (12, 'Gaming', 'Entertainment', 'High Risk', true, 'Stakes in games of chance', 'any size, in bursts'),
       (13, 'Crypto', 'Financial', 'High Risk', true, 'Coins bought on an exchange', 'medium to very large, in bursts')) v(merchant_key, merchant_category, category_group, category_type, is_high_risk,
                       category_description, typical_transaction_range)
