-- The column customerid without outer spaces and ASCII capitals.
translate(trim(customerid, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
