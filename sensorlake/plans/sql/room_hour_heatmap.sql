SELECT room_id
     , avg(temperature) FILTER (WHERE hour = 0) AS h0
     , avg(temperature) FILTER (WHERE hour = 1) AS h1
     , avg(temperature) FILTER (WHERE hour = 2) AS h2
     , avg(temperature) FILTER (WHERE hour = 3) AS h3
     , avg(temperature) FILTER (WHERE hour = 4) AS h4
     , avg(temperature) FILTER (WHERE hour = 5) AS h5
     , avg(temperature) FILTER (WHERE hour = 6) AS h6
     , avg(temperature) FILTER (WHERE hour = 7) AS h7
     , avg(temperature) FILTER (WHERE hour = 8) AS h8
     , avg(temperature) FILTER (WHERE hour = 9) AS h9
     , avg(temperature) FILTER (WHERE hour = 10) AS h10
     , avg(temperature) FILTER (WHERE hour = 11) AS h11
     , avg(temperature) FILTER (WHERE hour = 12) AS h12
     , avg(temperature) FILTER (WHERE hour = 13) AS h13
     , avg(temperature) FILTER (WHERE hour = 14) AS h14
     , avg(temperature) FILTER (WHERE hour = 15) AS h15
     , avg(temperature) FILTER (WHERE hour = 16) AS h16
     , avg(temperature) FILTER (WHERE hour = 17) AS h17
     , avg(temperature) FILTER (WHERE hour = 18) AS h18
     , avg(temperature) FILTER (WHERE hour = 19) AS h19
     , avg(temperature) FILTER (WHERE hour = 20) AS h20
     , avg(temperature) FILTER (WHERE hour = 21) AS h21
     , avg(temperature) FILTER (WHERE hour = 22) AS h22
     , avg(temperature) FILTER (WHERE hour = 23) AS h23
FROM bronze WHERE room_id IS NOT NULL GROUP BY room_id
