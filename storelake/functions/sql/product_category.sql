-- The category of the column product.
CASE
    WHEN product IN ('Mobile', 'Laptop', 'Tablet') THEN 'Electronics'
    WHEN product = 'Printer' THEN 'Peripherals'
    WHEN product = 'Smartwatch' THEN 'Wearables'
END
