-- uses: tokens
-- Every word of every text line with its position.
SELECT file_name, line_no, position, word FROM tokens
