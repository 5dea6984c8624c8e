SELECT * FROM course_lines SEMI JOIN schools USING (rbd)
