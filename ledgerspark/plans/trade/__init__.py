"""Jobs for sale, purchase and till (point-of-sale) orders and their stock moves."""
