-- uses: book
SELECT timestamp, address, value FROM book
