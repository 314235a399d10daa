"""Reports over the cleaned films: the seven gold reports and the analyses that extend them."""
