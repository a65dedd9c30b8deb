"""Analysis of questions, their answers, and how well each language's questions are answered."""
