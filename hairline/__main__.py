from hairline.cli import main

main()
