from farelane.cli import main

main()
